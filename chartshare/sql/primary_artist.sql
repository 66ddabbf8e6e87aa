-- Primary artist id (first entry of the JSON artist array) and that artist's name.
WITH a AS (
    SELECT mrelg_id,
           CASE WHEN json_valid(artists) AND json_type(artists) = 'ARRAY'
                THEN json_extract_string(artists, '$[0].ARTIST_ID') END AS primary_artist_id
    FROM album
)
SELECT a.mrelg_id, a.primary_artist_id, t.artist_name
FROM a LEFT JOIN artist t ON CAST(t.artist_id AS VARCHAR) = a.primary_artist_id
