"""spark-submit entry script: ``spark-submit --py-files presswatch.zip bin/presswatch_job.py JOB ...``."""

from presswatch.cli import main

if __name__ == "__main__":
    main()
