SELECT * FROM adjustment_ratios
