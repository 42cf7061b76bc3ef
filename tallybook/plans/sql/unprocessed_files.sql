SELECT * FROM @pending_files()
