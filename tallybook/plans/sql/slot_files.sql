SELECT * FROM @files_of_slots()
