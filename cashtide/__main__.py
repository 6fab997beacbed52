import sys

from cashtide.cli import main

sys.exit(main())
