SELECT ratecodeid, count(*) AS cnt
FROM trip_records
WHERE ratecodeid IS NOT NULL
GROUP BY ratecodeid
ORDER BY cnt DESC, ratecodeid
