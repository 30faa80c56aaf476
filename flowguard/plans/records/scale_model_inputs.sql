-- uses: archived_records
SELECT log_id, $scaled_numeric,
       land, logged_in, is_host_login, is_guest_login, protocol_type, service, flag
FROM (
    SELECT *,
           (SELECT map(list(feature), list(mean)) FROM scaler_params) AS means,
           (SELECT map(list(feature), list(if(std = 0, 1, std))) FROM scaler_params) AS divisors
    FROM records
)
