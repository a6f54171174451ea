SELECT *, unnest(regexp_extract(
    point_wkt, '^ *[Pp][Oo][Ii][Nn][Tt] *\( *([-.0-9]+) +([-.0-9]+) *\) *$', ['lon', 'lat']
))
FROM position_fixes
