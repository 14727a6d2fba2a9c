SELECT * FROM rides_fact WHERE false
