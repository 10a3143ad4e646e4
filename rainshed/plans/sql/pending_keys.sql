SELECT adm4 FROM code_list_scan
EXCEPT
SELECT entry_key FROM checksum_registry WHERE source = 'fetch'
