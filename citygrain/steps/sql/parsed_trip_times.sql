-- uses: reissue_cells
SELECT row_no, source_column, text, moment FROM reissue_cells WHERE target_column LIKE '%datetime'
