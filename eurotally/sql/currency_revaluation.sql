WITH positions AS (
    SELECT client_id, currency,
           coalesce(sum(CASE WHEN kind = 'payment' THEN value END), 0.0) - coalesce(sum(CASE WHEN kind = 'credit' THEN value END), 0.0) AS pos,
           coalesce(sum(CASE WHEN kind = 'payment' THEN eur END), 0.0) - coalesce(sum(CASE WHEN kind = 'credit' THEN eur END), 0.0) AS booked
    FROM tx WHERE client_id IS NOT NULL GROUP BY client_id, currency
), valued AS (
    SELECT p.*, CASE WHEN p.currency = 'Euro' THEN pos ELSE pos / nullif(r.rate, 0.0) END AS cur
    FROM positions p LEFT JOIN (SELECT currency, max(rate) AS rate FROM currency_rates GROUP BY currency) r
      ON r.currency = p.currency
)
SELECT client_id, currency, round_even(pos, 4) + 0.0 AS position, round_even(booked, 4) + 0.0 AS booked_eur,
       round_even(cur, 4) + 0.0 AS current_eur, round_even(cur - booked, 4) + 0.0 AS difference
FROM valued
