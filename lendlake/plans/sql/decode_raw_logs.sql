-- uses: decoded_log_rows
SELECT DISTINCT * EXCLUDE (block_number) FROM decoded_log_rows
