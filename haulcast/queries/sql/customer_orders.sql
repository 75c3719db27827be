SELECT * FROM freight_orders WHERE customer_code IN ('ALVOQ', 'BRUNTIX', 'CEVARO')
