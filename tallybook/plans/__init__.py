"""The batch jobs: discover, extract, clean, archive, load and maintain."""
