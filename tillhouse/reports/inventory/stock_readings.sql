-- uses: inventory_clean
SELECT * FROM inventory_clean WHERE COLUMNS(*) IS NOT NULL
