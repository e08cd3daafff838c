"""ERP extract readers and result storage that is safe against reruns and interrupted runs."""
