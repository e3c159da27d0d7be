WITH loans AS (
    SELECT loanid, clienteid,
           first(importeaprobado ORDER BY fechadesembolso DESC NULLS LAST, importeaprobado DESC) AS importeaprobado,
           first(saldocontable ORDER BY fecha DESC NULLS LAST, saldocontable DESC) AS saldocontable,
           max(abs_difference) AS max_abs_difference
    FROM (${reconciled_rows})
    WHERE _merge = 'both' AND loanid IS NOT NULL AND clienteid IS NOT NULL
    GROUP BY loanid, clienteid
    HAVING bool_or(mismatch)
),
evidence AS (
    SELECT *, importeaprobado::DECIMAL(38, 2) AS approved, saldocontable::DECIMAL(38, 2) AS booked,
           (SELECT coalesce(sum(l.saldocontable), 0) FROM contabilidad l
            WHERE l.loanid = loans.loanid AND l.clienteid = loans.clienteid) AS total_booked,
           (SELECT min(other.loanid) FROM loans other
            WHERE other.clienteid = loans.clienteid AND other.importeaprobado = loans.saldocontable
              AND other.saldocontable = loans.importeaprobado) AS mirror_loanid
    FROM loans
)
SELECT loanid, clienteid, importeaprobado, saldocontable, max_abs_difference,
       CASE WHEN abs(approved - booked) <= 1000 THEN 'superseded'
            WHEN abs(approved - total_booked) <= 1000 THEN 'booked_in_pieces'
            WHEN 0 IN (approved, booked) THEN 'missing_amount'
            WHEN abs(approved + booked) <= 1000 THEN 'sign_flipped'
            WHEN booked IN (approved * 10, approved * 100, approved * 1000)
              OR approved IN (booked * 10, booked * 100, booked * 1000) THEN 'decimal_shifted'
            WHEN mirror_loanid IS NOT NULL THEN 'swapped'
            ELSE 'unexplained' END AS pattern,
       CASE WHEN pattern = 'swapped' THEN mirror_loanid END AS swapped_with
FROM evidence
