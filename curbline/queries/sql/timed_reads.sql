-- The reads, with their time in microseconds and their position as doubles.
SELECT *, epoch_us(horodatage_lecture) AS micros,
    longitude::VARCHAR::DOUBLE AS lon, latitude::VARCHAR::DOUBLE AS lat
FROM plate_reads
