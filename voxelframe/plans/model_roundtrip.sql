-- saved and reloaded model state equals the input state
SELECT run_id, epoch, tag, param_id, weight, m, v, step, best_ema FROM model_state
