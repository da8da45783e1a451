-- Typed settings from the string-valued params map.
SELECT run_id, upper(trim(tags['stock'])) AS symbol, params['model'] AS model,
       TRY_CAST(trim(params['input_size']) AS INTEGER) AS input_size,
       TRY_CAST(trim(params['output_size']) AS INTEGER) AS output_size,
       TRY_CAST(trim(params['projection_size']) AS INTEGER) AS projection_size,
       TRY_CAST(trim(params['hidden_size']) AS INTEGER) AS hidden_size,
       TRY_CAST(trim(params['num_layers']) AS INTEGER) AS num_layers,
       TRY_CAST(trim(params['seq_len']) AS INTEGER) AS seq_len,
       TRY_CAST(trim(params['num_epochs']) AS INTEGER) AS num_epochs,
       TRY_CAST(trim(params['lr']) AS DOUBLE) AS lr,
       TRY_CAST(trim(params['weight_decay']) AS DOUBLE) AS weight_decay,
       CASE WHEN regexp_full_match(params['feature_columns'],
                 '\[\s*((''[^'']*''|"[^"]*")(\s*,\s*(''[^'']*''|"[^"]*"))*)?\s*\]')
            THEN list_transform(regexp_extract_all(params['feature_columns'], '''[^'']*''|"[^"]*"'),
                                lambda s: s[2:-2]) END AS feature_columns,
       CASE WHEN regexp_full_match(params['target_columns'],
                 '\[\s*((''[^'']*''|"[^"]*")(\s*,\s*(''[^'']*''|"[^"]*"))*)?\s*\]')
            THEN list_transform(regexp_extract_all(params['target_columns'], '''[^'']*''|"[^"]*"'),
                                lambda s: s[2:-2]) END AS target_columns,
       params['data_period'] AS data_period, params['scaler'] AS scaler,
       CAST(try_strptime(params['start_date'], '%Y-%m-%d') AS DATE) AS start_date,
       CAST(try_strptime(params['end_date'], '%Y-%m-%d') AS DATE) AS end_date
FROM model_runs WHERE cardinality(params) > 0
