SELECT * FROM rides_fact
