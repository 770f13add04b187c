-- Monthly absolute NAV differences, production against staging, accounts on both sides.
SELECT * FROM ({ENVIRONMENT_RECON}) r
