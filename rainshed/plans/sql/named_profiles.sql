-- The profiles with their names in the master's form.
SELECT
    *,
    lower(regexp_replace(coalesce(nama_wilayah, ''), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'))
        AS village,
    lower(regexp_replace(coalesce(kecamatan, ''), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'))
        AS district
FROM profile_merge
