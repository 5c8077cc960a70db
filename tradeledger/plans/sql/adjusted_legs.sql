SELECT * FROM adjusted_legs
