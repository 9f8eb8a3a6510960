SELECT * FROM statement_history WHERE created_date = (SELECT max(created_date) FROM statement_history)
