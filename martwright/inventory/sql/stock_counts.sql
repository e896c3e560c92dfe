-- The rows of the stock fact whose count is known.
SELECT * FROM fct_inventory_snapshot WHERE on_hand_units IS NOT NULL
