-- Every landed file read as CSV: its header, the sanitized names, and its records as lists of cells.
WITH split AS (
    SELECT *, list_transform(
        list_filter(
            regexp_split_to_array(regexp_replace(coalesce(body, ''), '^\x{FEFF}', ''), '\r?\n'),
            lambda line: trim(line, ' ') <> ''),
        lambda line: list_transform(
            regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda cell: if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell))) AS lines
    FROM landed_files
), named AS (
    SELECT * EXCLUDE (lines), coalesce(lines[1], []) AS header, lines[2:] AS records,
           list_transform(coalesce(lines[1], []),
               lambda name: lower(regexp_replace(regexp_replace(name, '[()]', '', 'g'), '[ -]', '_', 'g'))) AS names
    FROM split
)
SELECT *, list_unique(names) < len(names) AS header_collision FROM named
