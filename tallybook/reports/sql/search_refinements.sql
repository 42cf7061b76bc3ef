SELECT * FROM @refinements()
