-- One close per security and date, averaging duplicate quotes.
SELECT * FROM ({DAILY_PRICES}) d
