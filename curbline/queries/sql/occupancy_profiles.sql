SELECT segment,
    coalesce(avg(occupancy) FILTER (hour(began) BETWEEN 0 AND 5), avg(occupancy)) AS night,
    coalesce(avg(occupancy) FILTER (hour(began) BETWEEN 6 AND 11), avg(occupancy)) AS morning,
    coalesce(avg(occupancy) FILTER (hour(began) BETWEEN 12 AND 17), avg(occupancy)) AS afternoon,
    coalesce(avg(occupancy) FILTER (hour(began) BETWEEN 18 AND 23), avg(occupancy)) AS evening
FROM lap_occupancies
GROUP BY segment
