-- Stored verdicts per status.
SELECT status, count(*) AS total_validations FROM recon_results GROUP BY status
