SELECT id, column_name, clean AS value FROM ${dump_values}
