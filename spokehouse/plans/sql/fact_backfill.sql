SELECT * FROM $backfilled_facts
