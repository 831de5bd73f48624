"""Reference DuckDB SQL for the only model with a closed-form solution, run over the tables of a data directory."""

PRICE_ELASTICITY = """
    SELECT stock_code, lines, if(abs(slope) < 1e-9, 0, slope) AS elasticity,
           if(abs(height) < 1e-9, 0, height) AS intercept, if(abs(explained) < 1e-9, 0, explained) AS r_squared
    FROM (
        SELECT stock_code, count(*) AS lines, regr_slope(ln(quantity), ln(unit_price)) AS slope,
               regr_intercept(ln(quantity), ln(unit_price)) AS height,
               CASE WHEN count(DISTINCT quantity) > 1 THEN corr(ln(quantity), ln(unit_price)) ** 2 END AS explained
        FROM fact_transactions WHERE stock_code IS NOT NULL AND quantity > 0 AND unit_price > 0
        GROUP BY stock_code HAVING lines >= 20 AND count(DISTINCT unit_price) >= 3
    )
"""
