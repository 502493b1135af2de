WITH readings AS ({{steps/valid_train}})
{{steps/life_labels}}
