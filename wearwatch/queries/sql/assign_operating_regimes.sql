WITH training AS ({{steps/valid_train}}), readings AS (FROM training)
SELECT row_id, engine_id, cycle, op_regime FROM readings JOIN ({{steps/regimes}}) USING (row_id)
