-- Distinct non-null amount texts and their numbers.
SELECT raw_value, @AMOUNT(s)@ AS amount
FROM (SELECT DISTINCT amount AS raw_value, @STRIP(amount)@ AS s FROM ro WHERE amount IS NOT NULL)
