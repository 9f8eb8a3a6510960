SELECT * FROM $name_index
