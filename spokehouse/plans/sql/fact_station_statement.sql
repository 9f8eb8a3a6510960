SELECT * FROM $refreshed_facts
