SELECT * FROM trend_cells
