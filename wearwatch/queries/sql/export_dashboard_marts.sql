WITH training AS ({{steps/valid_train}}),
{{steps/master}}
{{steps/summary}}
