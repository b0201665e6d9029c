-- donation_history
SELECT row_number() OVER (ORDER BY date DESC NULLS LAST, seq) AS position, * FROM donations WHERE funded_by = 'Foodbank'
