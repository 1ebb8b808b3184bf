SELECT * FROM time
