-- Positions and breaks per account and asset category for today.
SELECT * FROM ({SUMMARY_GRID}) g
