SELECT * FROM str_reg_raw
