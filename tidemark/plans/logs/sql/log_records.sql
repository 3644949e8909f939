-- uses: numbered_records
SELECT * EXCLUDE (line_no, run_no) FROM numbered_records
