-- uses: accepted_records
-- Every value at any depth of each distinct content.
SELECT row_hash, node.fullkey,
       CASE node.type WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'number' WHEN 'BIGINT' THEN 'number'
                      WHEN 'UBIGINT' THEN 'number' ELSE lower(node.type) END AS json_type,
       node.atom
FROM (SELECT DISTINCT row_hash, doc FROM accepted_records) contents, LATERAL json_tree(contents.doc) node
WHERE node.fullkey <> '$'
