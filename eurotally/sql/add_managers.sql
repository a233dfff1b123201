SELECT request_id,
       coalesce((SELECT max(id) FROM account_managers), 0)
         + row_number() OVER (ORDER BY requested_at, request_id) AS id,
       name, 0.0 AS revenue
FROM (SELECT DISTINCT * FROM admin_requests) WHERE action = 'add_manager'
