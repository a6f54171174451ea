WITH files AS (
    SELECT file_path, [
        [
            if(starts_with(field, ',"'),
                replace(regexp_extract(field, '^,"((?:[^"]|"")*)', 1), '""', '"')
                    || regexp_replace(field, '^,"(?:[^"]|"")*"?', ''),
                field[2:])
            FOR field IN regexp_extract_all(',' || line, ',(?:"(?:[^"]|"")*"?)?[^,]*')
        ]
        FOR line IN regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n|\r$')
        IF line <> ''
    ] AS lines
    FROM feed_files
    WHERE ends_with(file_path, '.csv') AND NOT contains(file_path, '/')
), records AS (
    SELECT file_path, lines[1] AS header, unnest(lines[2:]) AS fields,
        unnest(range(1, len(lines))) AS place
    FROM files
)
SELECT file_path, place::INTEGER AS record_no,
    nullif(fields[list_position(header, 'TimestampUtc')], '') AS timestamp_utc,
    nullif(fields[list_position(header, 'TimestampLocal')], '') AS timestamp_local,
    nullif(fields[list_position(header, 'PatrollerId')], '') AS patroller_id,
    nullif(fields[list_position(header, 'Infraction')], '') AS infraction,
    nullif(fields[list_position(header, 'Latitude')], '') AS latitude,
    nullif(fields[list_position(header, 'Longitude')], '') AS longitude,
    nullif(fields[list_position(header, 'LicensePlate')], '') AS license_plate,
    nullif(fields[list_position(header, 'LicensePlateState')], '') AS license_plate_state
FROM records
