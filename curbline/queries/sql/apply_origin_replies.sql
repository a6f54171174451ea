WITH answers AS (
    SELECT champ2 AS id_plaque, no_plaq AS plaque, reply_id,
        upper(regexp_extract(
            replace(code_postal, ' ', ''), '^[A-Za-z][0-9][A-Za-z]([0-9][A-Za-z][0-9])?$'
        )) AS code,
        CASE
            WHEN regexp_full_match(plaque_valide, '[Oo][Uu][Ii]') THEN true
            WHEN regexp_full_match(plaque_valide, '[Nn][Oo][Nn]') THEN false
        END AS verdict,
        nullif(trim(municipalite, ' ')[:50], '') AS town
    FROM origin_replies
    QUALIFY row_number() OVER (
        PARTITION BY champ2, no_plaq ORDER BY received_at DESC, reply_id DESC
    ) = 1
)
SELECT id_plaque, id_projet, plaque,
    if(reply_id IS NULL, rta, nullif(code[:3], '')) AS rta,
    if(reply_id IS NULL, udl, nullif(code[4:], '')) AS udl,
    if(reply_id IS NULL, plaque_est_valide, verdict) AS plaque_est_valide,
    if(reply_id IS NULL, municipalite, town) AS municipalite,
    reply_id
FROM plate_registry LEFT JOIN answers USING (id_plaque, plaque)
