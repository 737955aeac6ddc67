"""``python -m matinee.llm <job> <data_dir>``"""

from matinee.cli import main
from matinee.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
