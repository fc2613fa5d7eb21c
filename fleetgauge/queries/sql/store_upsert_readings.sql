${stored_readings}
