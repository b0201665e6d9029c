-- find_vouchers
SELECT * FROM voucher_feed WHERE voucher_code IN (SELECT voucher_code FROM voucher_requests WHERE action = 'remove' AND voucher_code IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY voucher_code ORDER BY seq) = 1
