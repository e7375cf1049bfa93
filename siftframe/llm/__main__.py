from siftframe.cli import main
from siftframe.jobs import discover_jobs
from siftframe.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs([jobs]))
