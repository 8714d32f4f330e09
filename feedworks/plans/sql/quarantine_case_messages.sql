SELECT *
FROM case_verdicts
