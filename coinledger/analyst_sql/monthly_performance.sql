-- Per coin and month: opening, highest, lowest and closing price, the return since the
-- close of the month before, and the deepest fall from a peak of the same month.
WITH prices AS (
    SELECT id, date, trunc(date, 'MONTH') AS month, current_price AS price,
           max(current_price) OVER (PARTITION BY id, trunc(date, 'MONTH') ORDER BY date) AS peak
    FROM daily_series
    WHERE current_price IS NOT NULL
),
months AS (
    SELECT id, month, count(*) AS days, min_by(price, date) AS open, max(price) AS high, min(price) AS low,
           max_by(price, date) AS close, min(pct_return(price, peak)) AS max_drawdown_pct
    FROM prices
    GROUP BY id, month
)
SELECT id, month, days, open, high, low, close,
       CASE WHEN lag(month) OVER coin = add_months(month, -1) THEN pct_return(close, lag(close) OVER coin) END AS return_pct,
       max_drawdown_pct
FROM months
WINDOW coin AS (PARTITION BY id ORDER BY month)
