-- learning rate at every distinct logged training step
SELECT DISTINCT run_id, step, 2e-4 * least(step / 100, 1) AS lr FROM step_log WHERE phase = 'train'
