SELECT p.file_path AS patrol_file, p.line_no AS patrol_line, s.file_path AS scan_file,
    s.line_no AS scan_line, plaque, p.horodatage_lecture AS patrol_time,
    s.horodatage_lecture AS scan_time
FROM normalize_patrol_feed AS p JOIN checked_scan_records AS s USING (plaque)
WHERE s.valid AND plaque <> 'NULL' AND abs(epoch_us(patrol_time) - epoch_us(scan_time)) <= 900000000
