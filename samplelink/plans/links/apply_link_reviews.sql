WITH verdicts AS (
    FROM {{latest_verdicts}}
    WHERE capture_id IN (SELECT capture_id FROM captures WHERE subject_id IS NOT NULL)
), judged AS (
    SELECT layout, sample_id,
        CASE
            WHEN bool_or(verdict AND v.capture_id = d.capture_id) THEN 'confirmed'
            WHEN bool_or(verdict) THEN 'corrected'
            WHEN bool_or(v.capture_id = d.capture_id) THEN 'rejected'
            ELSE 'automatic'
        END AS status,
        CASE status
            WHEN 'corrected' THEN min(v.capture_id) FILTER (verdict)
            WHEN 'rejected' THEN NULL
            ELSE min(d.capture_id)
        END AS resulting_id
    FROM {{link_decisions}} AS d LEFT JOIN verdicts AS v USING (layout, sample_id)
    WHERE layout IN ('2009_2011', '2010')
    GROUP BY layout, sample_id
)
SELECT layout, sample_id, status, capture_id, subject_id
FROM judged LEFT JOIN captures ON capture_id = resulting_id
