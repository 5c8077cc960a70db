SELECT * FROM net_movements
