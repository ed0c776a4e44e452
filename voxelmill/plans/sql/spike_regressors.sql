-- uses: spike_volumes
SELECT session_id, run, t, spike_no,
       coalesce(array_to_string(list_transform(range(1, n_spikes + 1), lambda k: if(k = spike_no, '1', '0')),
                                chr(9)), '') AS matrix_line,
       100 * n_spikes / n_volumes AS percent_outliers
FROM spike_volumes
