SELECT file_name, regexp_replace(content, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS content FROM landed_xml
