-- A padded ASCII decimal number; the first group is the number.
SELECT '^[\s\pZ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\pZ]*$' AS number
