-- needs: run_metric_history, recover_run_params, early_stop_epochs, best_epochs
SELECT symbol, CAST(rank AS INTEGER) AS rank, run_id, val_loss, seq_len, hidden_size, num_layers, lr, weight_decay,
       feature_columns
FROM (
  SELECT p.*, b.value AS val_loss,
         row_number() OVER (PARTITION BY p.symbol ORDER BY b.value, p.run_id) AS rank
  FROM model_runs r JOIN best_epochs b ON r.run_id = b.run_id AND b.key = 'final_val_loss'
  JOIN recover_run_params p ON p.run_id = r.run_id
  WHERE r.tags['run_type'] = 'candidate' AND r.status = 'FINISHED')
WHERE rank <= 5
