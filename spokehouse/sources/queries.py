"""Entry points for ingestion, table setup and SQL access on a dataset folder. All writes go to scratch storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.scratch import create_scratch_folder
from spokehouse.sources import responses
from spokehouse.sources.datasets import Dataset
from spokehouse.sources.feeds import (
    NANTES,
    PARIS,
    REGISTER_FEED,
    REGISTER_FIELDS,
    Fields,
    flatten_records,
)
from spokehouse.sources.warehouse import SqlConsole, Warehouse

CURRENT_CITY_TOTALS_SQL = """
SELECT s.city_code, count(*) AS stations_now, sum(r.bicycle_available) AS bikes_now
FROM Station_History s
LEFT JOIN (
    SELECT * FROM Statement_History WHERE Created_Date = (SELECT max(Created_Date) FROM Statement_History)
) r ON r.station_id = s.id
WHERE s.Created_Date = (SELECT max(Created_Date) FROM Station_History)
GROUP BY s.city_code
"""

CITY_CHANGES_SQL = """
WITH served AS (
    SELECT f.city_id, count(d.id) AS stations_then
    FROM (SELECT DISTINCT city_id, station_id FROM station_facts) f
    LEFT JOIN station_dim d ON d.id = f.station_id
    GROUP BY f.city_id
), register AS (
    SELECT id, name FROM city_history WHERE created_date = (SELECT max(created_date) FROM city_history)
)
SELECT c.id AS city_id, c.name AS old_name, r.name AS new_name, s.stations_then,
       coalesce(t.stations_now, 0) AS stations_now, t.bikes_now
FROM city_dim c
JOIN served s ON s.city_id = c.id
LEFT JOIN register r ON r.id = c.id
LEFT JOIN cities_today t ON t.city_code = c.id
"""


def gate_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each fetched response for ingestion and report the reason for any rejection."""
    return responses.validate_responses(Dataset(spark, data_dir)["feed_responses"])


def create_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load the six tables, rerun table creation as a later job would, and describe the stored tables."""
    location = create_scratch_folder(spark)
    warehouse = Warehouse(spark, location)
    warehouse.create_tables()
    warehouse.copy_from(Dataset(spark, data_dir))
    reopened_warehouse = Warehouse(spark, location)
    reopened_warehouse.create_tables()
    return reopened_warehouse.describe()


def sql_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query all six tables with SQL to report how each served city has changed since the star schema was loaded."""
    dataset = Dataset(spark, data_dir)
    console = SqlConsole(spark, lambda spec: dataset[spec.name])
    console.stage("cities_today", CURRENT_CITY_TOTALS_SQL)
    return console.query(CITY_CHANGES_SQL)
