SELECT from_cell, to_cell, count(*) AS moves, count(DISTINCT msisdn) AS subscribers, avg(seconds) AS mean_seconds
FROM moves
GROUP BY from_cell, to_cell
