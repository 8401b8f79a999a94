"""Online shop pipeline: load daily files through staging and quality checks into a star schema."""
