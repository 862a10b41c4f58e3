from jobtriage.cli import main

main()
