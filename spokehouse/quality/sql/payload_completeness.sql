WITH counted AS (
    SELECT feed, run_date, count(*) AS n_records,
           [count(code), count(name), count(size), count(city_name), count(coalesce(city_code, address)), count(lon),
            count(lat), count(status), count(docks), count(bikes), count(report_time)] AS counts,
           CASE feed
               WHEN 'communes' THEN ['code', 'nom', 'population']
               WHEN 'paris' THEN ['stationcode', 'name', 'capacity', 'nom_arrondissement_communes',
                                  'code_insee_commune', 'coordonnees_geo.lon', 'coordonnees_geo.lat', 'is_installed',
                                  'numdocksavailable', 'numbikesavailable', 'duedate']
               ELSE ['number', 'name', 'bike_stands', 'contract_name', 'address', 'position.lon', 'position.lat',
                     'status', 'available_bike_stands', 'available_bikes', 'last_update'] END AS names
    FROM $payload_records
    WHERE is_landed AND feed IN ('communes', 'paris', 'nantes')
    GROUP BY feed, run_date
), fields AS (
    SELECT feed, run_date, unnest(names) AS field_name, unnest(counts[:len(names)]) AS n_readable, n_records
    FROM counted
)
SELECT *, n_readable / n_records AS share FROM fields
